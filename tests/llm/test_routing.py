"""Test that all-to-all messages arrive intact and that shuffle rows scale with tasks rather than task pairs."""

import pyarrow as pa
import pytest

from riskframe.llm.routing import BUNDLE_SCHEMA, ShuffleRoute
from tests.helpers import assert_rows_equal

MESSAGE_SCHEMA = "origin long, target long, note binary"


def make_all_to_all_messages(spark, n_senders, n_receivers):
    pairs_df = spark.range(n_senders * n_receivers, numPartitions=2)
    pairs_df = pairs_df.selectExpr(
        f"id DIV {n_receivers} AS origin", f"id % {n_receivers} AS target"
    )
    return pairs_df.selectExpr(
        "*", "BINARY(repeat(concat(origin, '>', target), INT(target % 3))) AS note"
    )


def route_messages(messages_df, route):
    return route.deliver(
        messages_df.groupBy("origin").applyInArrow(
            lambda group: route.send(group), BUNDLE_SCHEMA
        )
    )


@pytest.mark.parametrize(
    ("n_senders", "n_receivers", "n_hops"),
    [(3, 1, 1), (30, 7, 2), (5, 29, 3), (0, 9, 2)],
)
def test_delivers_each_message_exactly_once(spark, n_senders, n_receivers, n_hops):
    route = ShuffleRoute("origin", "target", "note", n_receivers, 4)
    messages_df = make_all_to_all_messages(spark, n_senders, n_receivers)

    def unpack_messages(key, bundles):
        messages = route.unpack(bundles)
        return messages.set_column(1, "target", pa.repeat(key[0], len(messages)))

    assert route.n_hops == n_hops
    assert_rows_equal(
        route_messages(messages_df, route).applyInArrow(
            unpack_messages, MESSAGE_SCHEMA
        ),
        map(tuple, messages_df.collect()),
    )


@pytest.mark.parametrize("n_tasks", [16, 64])
def test_rows_per_receiver_do_not_grow_with_sender_count(spark, n_tasks):
    groups = route_messages(
        make_all_to_all_messages(spark, n_tasks, n_tasks),
        ShuffleRoute("origin", "target", "note", n_tasks, 4),
    )
    assert_rows_equal(groups.count(), [(receiver, 4) for receiver in range(n_tasks)])
