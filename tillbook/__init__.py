"""Tillbook: order, payment and return analytics for online shops, on Apache Spark."""

from tillbook.session import build_session
from tillbook.shop import Shop
from tillbook.sources.releases import Target

__all__ = ["Shop", "Target", "build_session"]
