"""Constants and schemas shared by all jobs. Schemas are declared, never inferred."""

# Raw topic names (one per service), the encoded topic suffix and the points' measurement name.
SERVICES = ("user", "post", "mail")
ENCODED_SUFFIX = "_avro"
MEASUREMENT = "access-log-data"

TOPIC_ROUTES = {service: service + ENCODED_SUFFIX for service in SERVICES}
ENCODED_TOPICS = tuple(TOPIC_ROUTES.values())

TOPIC_PARTITION = ("topic", "msg_partition")
COORDINATES = (*TOPIC_PARTITION, "msg_offset")

# The fields parsed from a log line, in wire order, and their typed equivalents.
TEXT_FIELDS = ("ip", "timestamp", "method", "url", "http_version", "status", "byte")
POINT_FIELDS = (
    "ip",
    "timestamp_ns",
    "method",
    "url",
    "http_version",
    "status",
    "byte_count",
)

COORDINATE_COLUMNS = "topic STRING, msg_partition INT, msg_offset BIGINT"
POINT_FIELD_COLUMNS = (
    "ip STRING, timestamp_ns BIGINT, method STRING, url STRING, http_version STRING, "
    "status STRING, byte_count BIGINT"
)

MESSAGE_SCHEMA = (
    f"{COORDINATE_COLUMNS}, msg_key BINARY, msg_value BINARY, msg_time TIMESTAMP, "
    "msg_time_type INT"
)
POINT_SCHEMA = f"{COORDINATE_COLUMNS}, measurement STRING, point_time TIMESTAMP, {POINT_FIELD_COLUMNS}"
QUARANTINE_SCHEMA = (
    f"{COORDINATE_COLUMNS}, msg_time TIMESTAMP, msg_value BINARY, reason STRING"
)
REQUEST_SCHEMA = (
    "request_id BIGINT, service STRING, requested_at TIMESTAMP, ip STRING, method STRING, "
    "url STRING, status INT, byte_count BIGINT"
)
OFFSET_SCRAPE_SCHEMA = (
    "scraped_at TIMESTAMP, metric STRING, topic STRING, msg_partition INT, "
    "consumer_group STRING, metric_value BIGINT"
)
LOG_FILE_SCHEMA = "file_path STRING, modified_at TIMESTAMP, file_bytes BINARY"
ADDRESS_LABEL_SCHEMA = "ip STRING, reviewed_at TIMESTAMP, is_bot BOOLEAN"
NETWORK_BLOCK_SCHEMA = (
    "block_id BIGINT, first_address BIGINT, last_address BIGINT, network_name STRING, "
    "country_code STRING"
)
