"""Ordered replay of per-key state machines as a distributed prefix scan.

Some change streams must be replayed in order because whether a change is accepted depends on
the state the earlier changes left (an 'add' is refused while the record exists). With a small
state space every change is a transition map ``state -> state``, an array indexed by state.
Maps compose associatively, so the state before every change follows from prefix compositions,
computed by pointer doubling: in round k each change composes its map with the one 2**k
positions earlier (a self join on key and rank). After ceil(log2(n)) rounds every change holds
the composition of all maps up to itself. No key's history is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoflow.session import checkpoint_dir

def compose_after(later: Column, earlier: Column) -> Column:
    """Transition map applying ``earlier`` then ``later``: result[s] = later[earlier[s]]."""
    return F.transform(earlier, lambda s: F.element_at(later, s + 1))


def prefix_compose(steps: DataFrame, key: str, rank: str, fn: str, max_rank: int) -> DataFrame:
    """For each (key, rank), replace the map ``fn`` by the composition of all maps of ranks 1..rank.

    ``rank`` numbers each key's steps 1, 2, ... in order; ``max_rank`` bounds it. Every round reads
    the previous round twice, so each round is checkpointed (in the shared checkpoint folder):
    the plan stays one join deep instead of doubling per round, and a lost executor recomputes
    one round, not the whole history.
    """
    checkpoint_dir(steps.sparkSession)
    current = steps.select(key, rank, fn).checkpoint()
    distance = 1
    while distance < max_rank:
        earlier = current.select(
            F.col(key).alias("_prior_key"), (F.col(rank) + distance).alias("_prior_rank"), F.col(fn).alias("_earlier")
        )
        joined = current.join(
            earlier, (current[key] == earlier["_prior_key"]) & (current[rank] == earlier["_prior_rank"]), "left"
        )
        composed = F.when(F.col("_earlier").isNull(), F.col(fn)).otherwise(compose_after(F.col(fn), F.col("_earlier")))
        current = joined.select(key, rank, composed.alias(fn)).checkpoint()
        distance *= 2
    return current

