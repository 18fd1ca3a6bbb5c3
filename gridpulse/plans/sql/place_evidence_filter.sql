-- Bare lot numbers and one-character first words flagged as unusable.
WITH p AS (SELECT DISTINCT place_text FROM enforcement_events WHERE place_text IS NOT NULL),
f AS (
  SELECT place_text,
    regexp_matches(regexp_replace(place_text, '[\s-]', '', 'g'), '^[0-9]+$') AS bare_number,
    coalesce(length(string_split_regex(regexp_replace(place_text, '^\s+|\s+$', '', 'g'), '\s+')[1]) < 2, true) AS short_word
  FROM p
)
SELECT place_text, bare_number, short_word, NOT bare_number AND NOT short_word AS usable FROM f
