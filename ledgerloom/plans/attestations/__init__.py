"""On-chain attestations and their payloads."""

from ledgerloom.plans.attestations.payloads import attestation_fields
from ledgerloom.plans.attestations.records import (
    attestation_schema_fields,
    attestations,
)

__all__ = ["attestation_fields", "attestation_schema_fields", "attestations"]
