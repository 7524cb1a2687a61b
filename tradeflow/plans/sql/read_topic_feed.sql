-- Every message of the topic as text with its time and position.
SELECT decode(value) AS value, "timestamp", partition, "offset" FROM feed_messages
