SELECT file_path, CAST(pos AS INTEGER) AS position, name FROM (
  SELECT file_path, generate_subscripts(string_split(header, ','), 1) AS pos, unnest(string_split(header, ',')) AS name FROM (SELECT file_path, regexp_replace(line, '\r$', '') AS header FROM snapshot_lines WHERE line_no = 1) h) t
