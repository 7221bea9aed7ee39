"""Reading tables from folders, and publishing new versions of them."""

from tillbook.sources.release import Release, open_release
from tillbook.sources.tables import Folders, Tables, read_tables

__all__ = ["Folders", "Release", "Tables", "open_release", "read_tables"]
