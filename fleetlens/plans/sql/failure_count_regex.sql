SELECT COUNT(*)::BIGINT AS failures FROM snapshot_lines
WHERE line_no > 1 AND regexp_matches(line, '^[^,]*,[^,]*,[^,]*,[^,]*,1(,|\r|$)')
