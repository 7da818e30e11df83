"""Build nested, validated, searchable documents from relational tables and keep them in sync."""

from docsync.model import Field, Kind, Model, records
from docsync.operators.cursor import Cursor
from docsync.plans.service import SyncService
from docsync.plans.spec import IndexSpec, Link
from docsync.plans.sync import IndexSync, SyncReport, sync_all
from docsync.session import build_session
from docsync.sinks.delivery import Delivery
from docsync.sinks.targets import Target, Warehouse
from docsync.sources.catalog import Catalog, ParquetCatalog

__all__ = [
    "Catalog",
    "Cursor",
    "Delivery",
    "Field",
    "IndexSpec",
    "IndexSync",
    "Kind",
    "Link",
    "Model",
    "ParquetCatalog",
    "SyncReport",
    "SyncService",
    "Target",
    "Warehouse",
    "build_session",
    "records",
    "sync_all",
]
