"""The versioned table specification shared by all history operators."""

from dataclasses import dataclass
from datetime import datetime, timedelta


@dataclass(frozen=True)
class HistorySpec:
    """Column names and settings used to track a table's history.

    Attributes:
        key: Columns that identify a record.
        version: Timezone-naive timestamp column that orders the versions of a record.
        active: Boolean column that marks a record's current version.
        expiry: Column that holds the inclusive end of a version's validity in an interval history.
        open_end: Expiry of a version that has no successor yet.
        gap: Time between a version's expiry and its successor's start. It must not exceed the
            resolution of `version`, or closely spaced versions would end before they start.
        flag: Boolean business column; a flag history records the date on which it becomes true.
        flag_date: Column that holds that date.
    """

    key: tuple[str, ...]
    version: str
    active: str = "is_active"
    expiry: str = "valid_until"
    open_end: datetime = datetime(2099, 12, 31)
    gap: timedelta = timedelta(seconds=1)
    flag: str = "flag"
    flag_date: str = "flag_date"

    @property
    def version_key(self) -> list[str]:
        """Columns that identify one version of one record."""
        return [*self.key, self.version]
