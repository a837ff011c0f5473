"""Validate PM2.5 monitor and raster data, align it on metric city grids, and audit the monitoring network."""

from hazegrid.settings import Box, Settings

__all__ = ["Box", "Settings"]
