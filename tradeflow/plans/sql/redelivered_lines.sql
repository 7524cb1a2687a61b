-- Lines carried by two or more messages, with their first position and validity.
WITH groups AS (
  SELECT value AS raw, count(*) AS copies, min(struct_pack(p := partition, o := "offset")) AS first
  FROM feed_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
),
repeated AS (SELECT decode(raw) AS value, copies, first.p AS first_partition, first.o AS first_offset FROM groups),
{{trade_lines parsed repeated}}
SELECT value, copies, first_partition, first_offset, reason IS NULL AS valid FROM parsed
