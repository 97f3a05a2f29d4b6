-- The column `byte` as an integer, null if it is invalid.
CASE WHEN regexp_full_match(byte, '[+-]?[0-9]+') THEN TRY_CAST(byte AS BIGINT) END
