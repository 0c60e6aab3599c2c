"""Spark MLlib models trained on historical auctions and eligibility decisions."""
