"""Registry of built-in loaders that a config row can reference by name."""

from __future__ import annotations

from sluice.loading.metering import load_meters, load_readings
from sluice.loading.site_usage import load_site_usage
from sluice.loading.transformations import Loader

LOADERS: dict[str, Loader] = {
    "load_readings": load_readings,
    "load_meters": load_meters,
    "load_site_usage": load_site_usage,
}
