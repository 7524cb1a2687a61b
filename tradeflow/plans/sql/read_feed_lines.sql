-- Every line of the text files with the file's time as timestamp.
SELECT value, file_time AS "timestamp", file_name, line_number FROM feed_lines
