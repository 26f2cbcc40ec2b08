"""Write-ahead records of what a load will append, so that a restart doesn't have to scan the stored tables."""

from dataclasses import astuple, dataclass
from datetime import date

from tillflow.sources.storage import glob_paths, touch, escape_glob
from tillflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Intent:
    """The number of ``headers`` and ``details`` that a delivery with ``feed_rows`` rows is about to append.

    ``earlier_loads`` counts the day's logged loads, including undone ones. The intent is complete once the log has more.
    """

    day: date
    feed_rows: int
    earlier_loads: int
    headers: int
    details: int

    def record(self, warehouse: Warehouse) -> None:
        """Persist the intent in the name of an empty marker file, which makes the write atomic."""
        touch(
            warehouse.spark,
            f"{_intents_folder(warehouse, self.day)}/{'_'.join(map(str, astuple(self)[1:]))}",
        )

    def resumes(self, recorded: "Intent") -> bool:
        """Return whether ``recorded`` is from an attempt at the same load that was never written to the run log."""
        return (self.feed_rows, self.earlier_loads) == (
            recorded.feed_rows,
            recorded.earlier_loads,
        )


def read_intents(warehouse: Warehouse, day: date) -> list[Intent]:
    """Return the intents of all loads that started writing for the given delivery date."""
    paths = glob_paths(
        warehouse.spark, f"{escape_glob(_intents_folder(warehouse, day))}/*"
    )
    return [
        Intent(day, *map(int, path.rpartition("/")[2].split("_"))) for path in paths
    ]


def get_started_days(warehouse: Warehouse) -> set[date]:
    """Return the delivery dates for which any load started writing."""
    paths = glob_paths(warehouse.spark, f"{escape_glob(warehouse.folder)}/_intents/*")
    return {date.fromisoformat(path.rpartition("/")[2]) for path in paths}


def _intents_folder(warehouse: Warehouse, day: date) -> str:
    return f"{warehouse.folder}/_intents/{day}"
