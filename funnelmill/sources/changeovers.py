"""Atomically replace parts of a table through a set of renames, even if the job fails partway through.

New files are staged first. Persisting the rename plan is the commit point: from then on, readers take the plan
into account, and every writer completes it before starting its own work.
Replaced data is retained in a ``_replaced-*`` folder under the table.
"""

import json
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from funnelmill.sources.files import Location, move_all

_OPEN, _CLOSED = "_changeover-", "_replaced-"
_PLAN_FILE = "plan.json"
# Prefixes of the folders in which this library and Spark keep replaced or uncommitted data.
_LEFTOVER_PREFIXES = (
    _OPEN,
    _CLOSED,
    "_staging-",
    "_unfinished-",
    "_temporary",
    ".spark-staging-",
)


class RowCountError(RuntimeError):
    """The row count of rewritten files does not reconcile with the data they were meant to replace."""


@dataclass(frozen=True)
class Changeover:
    """An atomic change to ``table``, staged in ``folder``. New rows are written to ``new``, partitioned by date."""

    table: Location
    folder: Location

    @classmethod
    def begin(cls, table: Location) -> "Changeover":
        complete_pending_changeovers(table)
        return cls(table, table / f"{_OPEN}{uuid4().hex}")

    @property
    def new(self) -> Location:
        return self.folder / "new"

    def commit(
        self, to_retire: Sequence[Location], moves: Sequence[tuple[Location, Location]]
    ) -> None:
        """Persist the plan, retire the folders in ``to_retire``, then apply the (source, target) ``moves``."""
        plan = {
            "retire": self._relative(to_retire),
            "place": [self._relative(move) for move in moves],
        }
        temp_plan_file = self.folder / f"draft-{_PLAN_FILE}"
        temp_plan_file.write_text(json.dumps(plan))
        temp_plan_file.move_to(self.folder / _PLAN_FILE)
        self.complete()

    def outdated(self) -> list[Location]:
        """Return the retired folders that have not been moved yet."""
        retired_folders = [self.table / path for path in self._plan()["retire"]]
        return [
            folder
            for folder in retired_folders
            if not (self.folder / "old" / folder.name).exists()
        ]

    def complete(self) -> None:
        """Apply the remaining renames."""
        move_all(
            (folder, self.folder / "old" / folder.name) for folder in self.outdated()
        )
        moves = [
            (self.table / source, self.table / target)
            for source, target in self._plan()["place"]
        ]
        move_all((source, target) for source, target in moves if source.exists())
        self.folder.move_to(self.table / self.folder.name.replace(_OPEN, _CLOSED))

    def _plan(self) -> dict[str, list]:
        return json.loads((self.folder / _PLAN_FILE).read_text())

    def _relative(self, locations: Sequence[Location]) -> list[str]:
        return [
            posixpath.relpath(location.path, self.table.path) for location in locations
        ]


def list_pending_changeovers(table: Location) -> list[Changeover]:
    """Return the changeovers that were committed but interrupted before all their renames finished."""
    return [
        Changeover(table, folder)
        for folder in table.children(_OPEN)
        if (folder / _PLAN_FILE).exists()
    ]


def complete_pending_changeovers(table: Location) -> None:
    """Complete any pending changeovers. Every writer calls this first."""
    for changeover in list_pending_changeovers(table):
        changeover.complete()


def retire_leftover_files(table: Location, retired_folder: Location) -> None:
    """Move all replaced and partially written data from a table to ``retired_folder`` for its owner to delete."""
    complete_pending_changeovers(table)
    move_all(
        (folder, retired_folder / uuid4().hex)
        for folder in table.children()
        if folder.name.startswith(_LEFTOVER_PREFIXES)
    )
