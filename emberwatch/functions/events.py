"""SQL predicates over the event schema for the event types used by detectors."""

FAILED_LOGIN = "(action = 'failed_login')"
SUCCESSFUL_LOGIN = "(action IN ('accepted_login', 'successful_login'))"
CLIENT_ERROR = "(status BETWEEN 400 AND 499)"
SERVER_ERROR = "(status BETWEEN 500 AND 599)"
HTTP_ERROR = "(status BETWEEN 400 AND 599)"
WEB_PROBE = "(status IN (403, 404))"

# Events that have an event time and can be attributed to a client.
HAS_TIMESTAMP_AND_IP = "(ts IS NOT NULL AND source_ip IS NOT NULL)"

# Composite key that identifies a client within a log source.
CLIENT_KEY = ("source_name", "source_ip")
