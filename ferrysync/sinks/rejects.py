"""A store of rejected rows that shrinks in step with the target they are loaded into.

When rows are tried again, the store's next version, without the accepted
rows, is written before the target's. It names the target version that will
hold them and counts only once that version has committed. So the rows leave
the store at the moment they enter the target: a stop before it keeps them in
the store, a stop after it finds them in the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import fs
from ..operators.constraints import REASON
from .files import FileTarget


class RejectStore(FileTarget):
    def _committed(self, number: int) -> bool:
        needs = fs.read_text(self.spark, f"{self.path}/v{number:06d}.needs")
        return super()._committed(number) and (needs is None or fs.exists(self.spark, f"{needs}/_SUCCESS"))

    def keep(self, rejects: DataFrame) -> None:
        """Add rejected rows, whole and with their reasons."""
        self.append(rejects.withColumn("reason", F.col(REASON)))

    def keep_only(self, rejects: DataFrame, target: FileTarget) -> None:
        """Hold just ``rejects`` from the moment that the next load into ``target`` has committed."""
        out = self.reserve()
        fs.write_text(self.spark, f"{out}.needs", target.reserve())
        self.commit(rejects.withColumn("reason", F.col(REASON)))
