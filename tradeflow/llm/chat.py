"""One chat format for conversations that arrive in different layouts.

A row's layout is recognised by its fingerprint, a hash of the nested field
paths that hold data.  The fingerprint selects a declarative mapping to
canonical turns, which one template then formats.  Everything is a column
expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
#: An invisible character that keeps ``<`` and ``|`` apart inside texts.
JOINER = "\u2060"


@dataclass(frozen=True)
class Layout:
    """Turns as fixed fields (``(role, field)`` pairs) or as an array of structs (``(array, role field, text field)``)."""

    turns: tuple[tuple[str, str], ...] = ()
    array: tuple[str, str, str] | None = None

    def paths(self) -> list[str]:
        if self.array:
            name, *fields = self.array
            return sorted(f"{name}[].{field}" for field in fields)
        return sorted(field for _, field in self.turns)


#: The layouts of common public instruction and chat collections.
LAYOUTS = (
    Layout(array=("messages", "role", "content")),
    Layout(array=("messages", "role", "text")),
    Layout(array=("conversations", "from", "value")),
    Layout(turns=(("user", "prompt"), ("assistant", "response"))),
    Layout(turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(turns=(("user", "instruction"), ("assistant", "output"))),
    Layout(turns=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)
#: Names that some collections use for the common roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _paths(row: StructType, name: str) -> str:
    """The field paths below a column, in order: ``name`` itself, or ``name[].field`` for arrays of structs."""
    kind = row[name].dataType
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
        return ",".join(sorted(f"{name}[].{field}" for field in kind.elementType.names))
    return name


def fingerprint(rows: DataFrame, columns: list[str]) -> Column:
    """A hash of the paths of all given columns that are not null in a row."""
    return F.xxhash64(F.concat_ws(",", *[F.when(F.col(name).isNotNull(), F.lit(_paths(rows.schema, name))) for name in sorted(columns)]))


def canonical_turns(rows: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``turns``, an array of ``role`` and ``text``, whatever the layout of a row.

    A null role or text is empty.  ``turns`` is null where no layout has the
    row's fingerprint.  Columns that no layout names are kept and ignored.
    """
    named = {field for layout in layouts for field in ([layout.array[0]] if layout.array else [f for _, f in layout.turns])}
    columns = [name for name in rows.columns if name in named]
    text = lambda value: F.coalesce(value.cast("string"), F.lit(""))

    def role(value: Column) -> Column:
        known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.coalesce(F.element_at(known, text(value)), text(value))

    def messages(name: str, role_field: str, text_field: str) -> Column:
        return F.transform(name, lambda t: F.struct(role(t[role_field]).alias("role"), text(t[text_field]).alias("text")))

    turns, present = F.lit(None), set().union(*[_paths(rows.schema, name).split(",") for name in columns]) if columns else set()
    mark = fingerprint(rows, columns)
    for layout in layouts:
        if not set(layout.paths()) <= present:
            continue
        if layout.array:
            value = messages(*layout.array)
        else:
            value = F.array(*[F.struct(F.lit(r).alias("role"), text(F.col(field)).alias("text")) for r, field in layout.turns])
        turns = F.when(mark == F.xxhash64(F.lit(",".join(layout.paths()))), value).otherwise(turns)
    return rows.withColumn("turns", turns.cast("array<struct<role:string,text:string>>"))


def escape(text: Column) -> Column:
    """Put a joiner into whatever looks like the start of a control string, however many it holds already."""
    return F.regexp_replace(text, f"<({JOINER}*)\\|", f"<$1{JOINER}|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, f"<({JOINER}*){JOINER}\\|", "<$1|")


def format_turns(rows: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Add ``segments``, the formatted conversation in pieces of ``text`` with a ``loss`` flag, and ``formatted``, their text.

    The loss mask covers exactly the texts of the roles in ``learn``.  Roles are
    URL-encoded, texts escaped, so no content can pass for a control string.
    """
    piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    turn = lambda t: F.array(
        piece(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"].isin(*learn)),
        piece(F.lit(END), F.lit(False)),
    )
    rows = rows.withColumn("segments", F.flatten(F.transform("turns", turn)))
    return rows.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.length(role) + 2
        text = F.substr(piece, start, F.length(piece) - start + 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))), turn)


def group_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Conversations stored as a row per turn, as ``messages`` in the order of turn, role and text.

    Repeated turns stay; rows without an id form one conversation.
    """
    message = F.struct("turn", "role", "text")
    return rows.groupBy(id_col).agg(F.sort_array(F.collect_list(message)).alias("messages")).withColumn(
        "messages", F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    )


def conversation_digests(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format conversations of any layout and describe each as read back from the formatted text and its loss mask."""
    formatted = format_turns(canonical_turns(rows))
    turns = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        formatted.select(id_col, "formatted", parse_turns(F.col("formatted")).alias("read"), F.array_join(learned, "").alias("loss"))
        .select(
            id_col,
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
