"""Table sources: directories, the Spark catalog, databases, or a combination of these."""

from tillhouse.sources.mart import HOME, HOUSEHOLD, PROFILE, Mart
from tillhouse.sources.tables import Folder, Namespace, Source, Tables, open_tables

__all__ = [
    "HOME",
    "HOUSEHOLD",
    "PROFILE",
    "Folder",
    "Mart",
    "Namespace",
    "Source",
    "Tables",
    "open_tables",
]
