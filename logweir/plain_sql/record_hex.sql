-- The seven text fields as an Avro record in hex.
array_to_string(list_transform(
    [ip, "timestamp", method, url, http_version, status, byte],
    lambda field: array_to_string(list_transform(
        list_filter([0, 7, 14, 21, 28], lambda bits: bits = 0 OR (2 * strlen(field)) >> bits > 0),
        lambda bits: printf(
            '%02X', ((2 * strlen(field)) >> bits) % 128 + if((2 * strlen(field)) >> bits > 127, 128, 0)
        )
    ), '') || hex(encode(field))
), '')
