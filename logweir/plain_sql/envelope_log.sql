-- The last `log` member of the column `text`, if that is a JSON object and the member a string.
list_transform(
    [CASE WHEN json_valid(text) THEN
        list_filter(list_zip(json_keys(text), json_extract(text, '$.*')), lambda m: m[1] = 'log')[-1][2]
    END],
    lambda member: CASE WHEN json_type(member) = 'VARCHAR' THEN json_extract_string(member, '$') END
)[1]
