SELECT directory, SUM(length)::BIGINT AS bytes FROM (
  SELECT DISTINCT u.path, u.length, array_to_string(u.s[1:j], '/') AS directory
  FROM (SELECT f.path, f.length, array_to_string(s[1:i], '/') AS root, i, s
  FROM (SELECT path, length, string_split(path, '/') AS s FROM file_listing) f,
       LATERAL (SELECT unnest(range(1, len(f.s))) AS i) r
  WHERE regexp_full_match(f.s[i], 'q[0-9]_[0-9]{4}')) u, LATERAL (SELECT unnest(range(u.i, LEAST(u.i + $max_depth, len(u.s) - 1) + 1)) AS j) d) t
GROUP BY directory ORDER BY bytes, directory
