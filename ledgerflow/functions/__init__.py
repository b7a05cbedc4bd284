"""Column-level functions: parsing of export texts and cleaning of fields."""

from ledgerflow.functions import cleaning, parsing

__all__ = ["cleaning", "parsing"]
