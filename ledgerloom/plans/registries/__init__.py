"""Lookup tables used by other jobs: tokens, known addresses, method signatures and names."""

from ledgerloom.plans.registries.addresses import address_registry
from ledgerloom.plans.registries.names import (
    name_records_by_address,
    name_records_latest,
)
from ledgerloom.plans.registries.parameters import event_param_members
from ledgerloom.plans.registries.signatures import signature_registry
from ledgerloom.plans.registries.tokens import token_metadata

__all__ = [
    "address_registry",
    "event_param_members",
    "name_records_by_address",
    "name_records_latest",
    "signature_registry",
    "token_metadata",
]
