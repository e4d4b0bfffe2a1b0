"""Process nested JSON movie records through bronze, silver and gold zones on Spark."""

from refinery.plans.refresh import refine_folder, refine_records
from refinery.session import build_session
from refinery.sources.table import Table
from refinery.sources.zones import Zones

__all__ = ["Table", "Zones", "build_session", "refine_folder", "refine_records"]
