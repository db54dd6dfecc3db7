"""Sources: the usage tables, comma-separated landing files and text landing files."""

from runtally.sources.csv import read_csv
from runtally.sources.files import is_visible_name, landing_order
from runtally.sources.tables import read_table

__all__ = ["is_visible_name", "landing_order", "read_csv", "read_table"]
