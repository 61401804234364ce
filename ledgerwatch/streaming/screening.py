"""Streaming screening of online transfers against the IP and payee blacklist."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.crypto import Cipher, require_common_key, get_schema_key_id
from ledgerwatch.links.blacklist import listings_by_route, screen_transfers
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.schemas import SCHEMAS
from ledgerwatch.storage import materialize
from ledgerwatch.streaming.triggers import (
    AVAILABLE_NOW_TRIGGER,
    create_checkpointed_writer,
)


class BlacklistScreen:
    """Screens transfers with a stateless stream-static join. Spark's file sink appends each hit exactly once.

    An encrypted blacklist is never decrypted: incoming transfers are encrypted with the same ``cipher`` instead.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        blacklist_df: DataFrame,
        cipher: Cipher | None = None,
    ):
        require_common_key(
            {
                "the blacklist": get_schema_key_id(blacklist_df.schema),
                "the stream": cipher and cipher.label,
            }
        )
        self.warehouse, self.cipher = warehouse, cipher
        self.path = (warehouse.root / "streamed/blacklist_hits").path
        self.blacklist = materialize(blacklist_df, "blacklist")
        self.listings = materialize(listings_by_route(self.blacklist), "listings")

    def start(
        self,
        channel_log_df: DataFrame,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        hits_df = self._screened(channel_log_df)
        return (
            create_checkpointed_writer(
                hits_df, self.warehouse, "blacklist_screen", trigger
            )
            .format("parquet")
            .start(self.path)
        )

    def hits(self) -> DataFrame:
        spark = self.warehouse.spark
        empty_df = spark.createDataFrame([], SCHEMAS["channel_log"])
        return spark.read.schema(self._screened(empty_df).schema).parquet(self.path)

    def _screened(self, requests_df: DataFrame) -> DataFrame:
        if self.cipher:
            requests_df = self.cipher.protect(requests_df)
        return screen_transfers(requests_df, self.blacklist, self.listings)
