"""Files imported by name: each once, in any order, also after an import that stopped."""

import pytest

from tests.conftest import SAMPLE_LINE, edit
from tradeflow.layout import FILE_LINE
from tradeflow.sinks import file_import
from tradeflow.sinks.topic_import import read_published


@pytest.fixture
def lines(spark):
    import datetime as dt

    time = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up files; the second has no valid line.
    rows = [("a", 1, SAMPLE_LINE), ("a", 2, "HDR"), ("a", 3, SAMPLE_LINE), ("b", 1, "HDR"), ("c", 1, edit(quantity_long="0000000040"))]
    return spark.createDataFrame([(name, number, value, time) for name, number, value in rows], FILE_LINE)


def changes(spark, out):
    return sorted((r.file_name, r.import_no, r.key, r.records, r.added, r.total_after) for r in file_import.read_changes(spark, out).collect())


def test_each_file_counts_once_even_after_a_stop(spark, lines, tmp_path, monkeypatch):
    out = str(tmp_path / "series")
    with pytest.raises(FileNotFoundError):
        file_import.import_file(spark, lines, "missing", out)
    assert not (tmp_path / "series").exists()
    assert file_import.import_file(spark, lines, "c", out) == 1

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(file_import, "classified_lines", stop)
        with pytest.raises(RuntimeError):
            file_import.import_file(spark, lines, "a", out)
    assert file_import.import_file(spark, lines, "b", out) == 3
    assert file_import.import_file(spark, lines, "a", out) == 2
    assert changes(spark, out) == [("a", 2, "5208_FU", 2, 2.0, 42.0), ("c", 1, "5208_FU", 1, 40.0, 40.0)]
    published = read_published(spark, f"{out}/topic")
    assert sorted((r.file_name, r.line_number) for r in published.collect()) == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1)]


def test_a_list_of_files_moves_the_totals_like_single_imports_in_the_same_jobs(spark, lines, tmp_path):
    def imported(names, out):
        spark.sparkContext.setJobGroup(out, "counted for the test")
        files = spark.createDataFrame([(name, place) for place, name in enumerate(names)], "file_name string, place int")
        file_import.import_files(spark, lines_of(names), files, out)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(out))

    def lines_of(names):
        # Made-up files with one trade each, next to those of the fixture.
        rows = [(name, 1, edit(quantity_long="0000000005"), None) for name in names if name not in "abc"]
        return lines.unionByName(spark.createDataFrame(rows, lines.schema)) if rows else lines

    few, many = str(tmp_path / "few"), str(tmp_path / "many")
    jobs = imported(["c", "b", "a"], few)
    assert changes(spark, few) == [("a", 3, "5208_FU", 2, 2.0, 42.0), ("c", 1, "5208_FU", 1, 40.0, 40.0)]
    topic = read_published(spark, f"{few}/topic").groupBy("partition", "file_name").agg({"offset": "min"}).orderBy("partition", "min(offset)")
    names = [(r.partition, r.file_name) for r in topic.collect()]
    assert names == sorted(names, key=lambda r: (r[0], "cba".index(r[1])))
    assert imported(["c", "b", "a", *(f"more {i:02}" for i in range(20))], many) < 2 * jobs
    assert max(r[5] for r in changes(spark, many)) == 142.0
