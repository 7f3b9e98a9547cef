"""Data sharing requests from external recipients, extracted from the access audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The service that governs shares, its actions that expose shared data, and the status code of a granted request.
GOVERNANCE_SERVICE = "catalog"
SHARING_ACTIONS = ("getShare", "getTableInShare", "accessShare")
SUCCESS_STATUS_CODE = "200"


def get_sharing_requests(audit_log: DataFrame) -> DataFrame:
    """Return all data sharing requests in an audit table or stream, regardless of response status."""
    is_sharing = (F.col("service_name") == GOVERNANCE_SERVICE) & F.col(
        "action_name"
    ).isin(*SHARING_ACTIONS)
    return audit_log.filter(is_sharing).select(
        "audit_id",
        "event_time",
        "action_name",
        F.col("request_params.recipient").alias("sharing_recipient"),
        "request_params.share_name",
        F.col("request_params.table_name").alias("shared_table"),
        F.col("response.status").alias("request_status"),
    )
