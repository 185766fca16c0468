"""Material weight analytics on Spark.

Turns an article property export, a daily sales and despatch feed and an article
master into material weight declarations: kilograms per material per category,
per article and country, and the weight of articles whose composition is unknown.
"""

from matwise.config import DeclarationSettings

__all__ = ["DeclarationSettings"]
