-- Place texts with brackets, noise words and extra blanks removed.
WITH p AS (SELECT DISTINCT place_text FROM enforcement_events WHERE place_text IS NOT NULL)
SELECT place_text, nullif(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(place_text, '\([^)]*\)', '', 'g'), '앞', ''), '인근', ''), '건너편', ''), '부근', ''), '옆', ''), '사거리', ''), '입구', ''), '맞은편', ''), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '') AS cleaned FROM p
