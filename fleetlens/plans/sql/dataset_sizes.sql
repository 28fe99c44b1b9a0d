SELECT root, SUM(length)::BIGINT AS bytes FROM (SELECT f.path, f.length, array_to_string(s[1:i], '/') AS root, i, s
  FROM (SELECT path, length, string_split(path, '/') AS s FROM file_listing) f,
       LATERAL (SELECT unnest(range(1, len(f.s))) AS i) r
  WHERE regexp_full_match(f.s[i], 'q[0-9]_[0-9]{4}')) u GROUP BY root
