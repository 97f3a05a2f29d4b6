-- The column `timestamp` in epoch nanoseconds, null if it is invalid.
list_transform(
    [regexp_extract(
        "timestamp",
        '^(\d{4}-\d\d-\d\d)T([01]?\d|2[0-3]):([0-5]\d):([0-5]\d)(?:[.,](\d+))?(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))$',
        ['day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zone']
    )],
    lambda p: TRY(CAST(
        (
            (p.day::DATE - DATE '1970-01-01')::HUGEINT * 86400
            + p.hh::INT * 3600 + p.mm::INT * 60 + p.ss::INT
            - if(p.sign = '-', -60, 60) * (('0' || p.zone[1:2])::INT * 60 + ('0' || p.zone[4:5])::INT)
        ) * 1000000000 + rpad(p.fraction[1:9], 9, '0')::INT
        AS BIGINT
    ))
)[1]
