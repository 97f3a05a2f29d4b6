SELECT topic, msg_partition, msg_offset, topic || '_avro' AS out_topic, $record_hex AS value_hex
FROM $raw_lines
WHERE topic IN ('user', 'post', 'mail') AND outcome <> 'unparsed'
