"""Counting the rows that jobs shuffle and broadcast."""

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class DataMovementMetrics:
    """The number of rows in each of the `shuffles` and `broadcasts` of the frames that were run."""

    shuffles: list[int] = field(default_factory=list)
    broadcasts: list[int] = field(default_factory=list)

    def run(self, rows: DataFrame) -> int:
        """Compute the rows, note their exchanges, and return their number."""
        execution = rows.select("*")._jdf.queryExecution()
        count = execution.toRdd().count()
        for kind, node in _iter_plan_nodes(execution.executedPlan()):
            if kind == "ShuffleExchangeExec":
                self.shuffles.append(
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
            elif kind == "BroadcastExchangeExec":
                self.broadcasts.append(node.metrics().apply("numOutputRows").value())
        return count

    def clear(self) -> None:
        """Forget the frames that were run so far."""
        self.shuffles.clear()
        self.broadcasts.clear()


def _iter_plan_nodes(plan) -> Iterator[tuple]:
    kind = plan.getClass().getSimpleName()
    yield kind, plan
    if kind == "AdaptiveSparkPlanExec":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from _iter_plan_nodes(plan.plan())
    else:
        children = plan.children()
        for index in range(children.size()):
            yield from _iter_plan_nodes(children.apply(index))
