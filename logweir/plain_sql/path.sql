-- The path of the column `url`.
coalesce(nullif(regexp_replace(split_part(split_part(url, '?', 1), '#', 1), '^https?://[^/]*', ''), ''), '/')
