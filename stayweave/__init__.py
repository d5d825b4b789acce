"""Spark jobs that clean hotel bookings and join them with hotel and weather data."""

from stayweave.config import Config, Files, Topic

__all__ = ["Config", "Files", "Topic"]
__version__ = "0.1.0"
