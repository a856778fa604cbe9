"""Perpetual futures."""

from ledgerloom.plans.perpetuals.trades import perpetual_trades

__all__ = ["perpetual_trades"]
