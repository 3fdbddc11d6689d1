"""Track ingested responses so that each is parsed once, even if it arrives late or out of order."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from hazecast.functions.clock import timestamp_literal, utc_date
from hazecast.operators.frames import summarize
from hazecast.session import materialize_lookup
from hazecast.sinks.tables import KeyedTable
from hazecast.sinks.warehouse import Warehouse

_LEDGER_COLUMNS = ("response_id", "fetched_at")
_EPOCH = datetime.fromtimestamp(0, UTC)


class ResponseLedger:
    """Stores the ids of one feed's ingested responses, partitioned by fetch date."""

    def __init__(self, warehouse: Warehouse, feed: str):
        path = warehouse.path(f"ingested_{feed}")
        self.table = KeyedTable(
            warehouse.spark, path, keys=["response_id"], day_of="fetched_at"
        )

    def pending(self, responses: DataFrame) -> DataFrame:
        """Return the responses that have not been recorded as ingested.

        Per-day id checksums are compared first, which avoids shuffling ids or reading payloads. Only the time range
        spanning the mismatched days is then anti-joined on id and read in full.
        """
        if not self.table.exists():
            return responses
        changed_days_df = _summarize_by_day(responses).join(
            _summarize_by_day(self.table.read()),
            ["day", "responses", "checksum"],
            "left_anti",
        )
        bounds = changed_days_df.selectExpr(
            "unix_micros(min(earliest))", "unix_micros(max(latest))"
        ).first()
        if bounds[0] is None:
            return responses.limit(0)
        start_time, end_time = (
            timestamp_literal(_EPOCH + timedelta(microseconds=micros))
            for micros in bounds
        )
        range_filter = f"fetched_at >= {start_time} AND fetched_at <= {end_time}"
        candidates_df = responses.filter(range_filter)
        ingested_df = self.table.read().filter(range_filter)
        new_ids_df = materialize_lookup(
            candidates_df.select("response_id").join(
                ingested_df, "response_id", "left_anti"
            )
        )
        return candidates_df.join(new_ids_df, "response_id", "left_semi")

    def record(self, responses: DataFrame) -> None:
        self.table.upsert(responses.select(*_LEDGER_COLUMNS))


def _summarize_by_day(responses: DataFrame) -> DataFrame:
    return summarize(
        responses.selectExpr(*_LEDGER_COLUMNS, f"{utc_date('fetched_at')} AS day"),
        ["day"],
        responses="count(*)",
        checksum="bit_xor(xxhash64(response_id))",
        earliest="min(fetched_at)",
        latest="max(fetched_at)",
    )
