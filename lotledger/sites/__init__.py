"""Supported auction sites. Each defines its own rules, which intentionally differ."""

from lotledger.sites.base import Site
from lotledger.sites.html_site import HtmlSite
from lotledger.sites.json_site import JsonSite

SITE1 = HtmlSite(name="site1", host="site1.example")
SITE2 = JsonSite(name="site2", host="site2.example")
SITES = (SITE1, SITE2)

__all__ = ["SITE1", "SITE2", "SITES", "HtmlSite", "JsonSite", "Site"]
