"""Per-address profiles."""

from ledgerloom.plans.addresses.first_seen import first_activity, first_funded_by
from ledgerloom.plans.addresses.summary import address_summary

__all__ = ["address_summary", "first_activity", "first_funded_by"]
