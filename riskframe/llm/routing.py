"""An all-to-all shuffle of small messages that avoids creating one row per (sender, receiver) pair.

Messages are batched into bundles. A sender emits one bundle per range of receivers, and relays regroup the bundles of
a few senders into narrower ranges, as in a butterfly network. No task emits more than ``max_fan_out`` bundles, and a
relay holds about as much data as one sender, so the row count of each hop grows linearly with the number of senders.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from riskframe.llm.arrays import (
    to_binary_array,
    change_mask,
    flatten_bytes,
    sizes_to_offsets,
    run_offsets,
)

BUNDLE_SCHEMA = "lane long, relay long, labels binary, payloads binary"

_HEADER_DTYPE = np.dtype([("sender", "<u4"), ("receiver", "<u4"), ("n_bytes", "<u4")])


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes message tables with the named columns: zero-based sender and receiver ids, and a binary payload."""

    sender: str
    receiver: str
    payload: str
    n_receivers: int
    max_fan_out: int

    @property
    def n_hops(self) -> int:
        """The number of shuffles needed to reach every receiver."""
        return next(
            n_hops
            for n_hops in count(1)
            if self.max_fan_out**n_hops >= self.n_receivers
        )

    @property
    def fan_out(self) -> int:
        """The smallest fan-out that needs no extra hop. Using it at every hop balances the load across relays."""
        n_hops = self.n_hops
        return next(
            fan_out for fan_out in count(1) if fan_out**n_hops >= self.n_receivers
        )

    def send(self, messages: pa.Table) -> pa.Table:
        """Pack one sender's messages into ``BUNDLE_SCHEMA`` rows."""
        return self._bundle(messages, hop=1)

    def deliver(self, bundles: DataFrame) -> GroupedData:
        """Relay the bundles through the remaining hops and group them by receiver id."""
        for hop in range(2, self.n_hops + 1):
            bundles = self._relay(bundles, hop)
        return bundles.groupBy("lane")

    def unpack(self, bundles: pa.Table) -> pa.Table:
        """Unpack bundles into one row per message."""
        headers = flatten_bytes(bundles["labels"])[0].view(_HEADER_DTYPE)
        payloads = flatten_bytes(bundles["payloads"])[0]
        id_columns = {
            self.sender: headers["sender"].astype(np.int64),
            self.receiver: headers["receiver"].astype(np.int64),
        }
        return pa.table(
            {
                **id_columns,
                self.payload: to_binary_array(
                    payloads, sizes_to_offsets(headers["n_bytes"])
                ),
            }
        )

    def _relay(self, bundles: DataFrame, hop: int) -> DataFrame:
        return bundles.groupBy("lane", "relay").applyInArrow(
            lambda group: self._bundle(self.unpack(group), hop), BUNDLE_SCHEMA
        )

    def _bundle(self, messages: pa.Table, hop: int) -> pa.Table:
        messages = messages.sort_by(self.receiver)
        senders = messages[self.sender].to_numpy()
        receivers = messages[self.receiver].to_numpy()
        payloads, offsets = flatten_bytes(messages[self.payload])
        headers = np.empty(len(messages), _HEADER_DTYPE)
        headers["sender"], headers["receiver"], headers["n_bytes"] = (
            senders,
            receivers,
            np.diff(offsets),
        )

        range_ids = receivers // self.fan_out ** (self.n_hops - hop)
        bundle_offsets = run_offsets(change_mask(range_ids))
        bundles = {
            "lane": range_ids[bundle_offsets[:-1]],
            "relay": senders[bundle_offsets[:-1]] // self.fan_out**hop,
            "labels": to_binary_array(headers, bundle_offsets),
            "payloads": to_binary_array(payloads, offsets[bundle_offsets]),
        }
        return pa.table(bundles)
