"""Binary payload decoding. Calldata is a four-byte selector followed by 32-byte words."""

from ledgerloom.functions.amounts import raw

SELECTOR_BYTES = 4
WORD_BYTES = 32
ADDRESS_BYTES = 20

# Gas cost per byte of transaction calldata.
ZERO_BYTE_GAS = 4
NONZERO_BYTE_GAS = 16


def to_hex(data: str) -> str:
    return f"lower(hex({data}))"


def selector(call_data: str) -> str:
    """Extract the method selector (up to four leading bytes) as a 0x-prefixed hex string."""
    return f"concat('0x', {to_hex(f'substring({call_data}, 1, {SELECTOR_BYTES})')})"


def calls_method(call_data: str, method_selector: str, words: int | None = None) -> str:
    """Check whether the call matches the selector and, if given, the exact argument word count."""
    condition = f"substring({call_data}, 1, {SELECTOR_BYTES}) = X'{method_selector.removeprefix('0x')}'"
    if words is not None:
        condition += f" AND length({call_data}) = {SELECTOR_BYTES + words * WORD_BYTES}"
    return f"({condition})"


def _word_start(position: int) -> int:
    return SELECTOR_BYTES + position * WORD_BYTES + 1


def _has_word(call_data: str, position: int) -> str:
    return f"length({call_data}) >= {_word_start(position + 1) - 1}"


def decode_address_argument(call_data: str, position: int) -> str:
    """Decode the address in word ``position`` (0-based); null if the calldata is too short."""
    start = _word_start(position + 1) - ADDRESS_BYTES
    address_hex = to_hex(f"substring({call_data}, {start}, {ADDRESS_BYTES})")
    return f"IF({_has_word(call_data, position)}, concat('0x', {address_hex}), NULL)"


def decode_amount_argument(call_data: str, position: int) -> str:
    """Decode the unsigned integer in word ``position``; null if missing or over 38 digits."""
    start = _word_start(position)
    high, low = (
        raw(f"conv(hex(substring({call_data}, {start + offset}, 8)), 16, 10)")
        for offset in (16, 24)
    )
    fits_128_bits = f"substring({call_data}, {start}, 16) = X'{'00' * 16}'"
    value = f"try_add(try_multiply({high}, {2**64}), {low})"
    return f"IF({_has_word(call_data, position)} AND {fits_128_bits}, {value}, NULL)"


def decode_u64_le(data: str, start: int) -> str:
    """Decode the unsigned little-endian 64-bit integer at byte position ``start`` (1-based)."""
    big_endian_bytes = ", ".join(
        f"substring({data}, {start + i}, 1)" for i in reversed(range(8))
    )
    return raw(f"conv(hex(concat({big_endian_bytes})), 16, 10)")


def unpadded_length(data: str) -> str:
    """Return the length in bytes, excluding leading and trailing zero bytes."""
    ltrim_length = f"(length(trim(LEADING '0' FROM hex({data}))) + 1) div 2"
    rtrim_length = f"(length(trim(TRAILING '0' FROM hex({data}))) + 1) div 2"
    trimmed_length = f"{ltrim_length} + {rtrim_length} - length({data})"
    return f"IF({data} IS NULL, NULL, int(greatest({trimmed_length}, 0)))"


def calldata_gas(data: str) -> str:
    """Compute the gas cost of ``data`` as transaction calldata."""
    nonzero_bytes = f"bigint(octet_length(replace(string({data}), chr(0), '')))"
    surcharge = NONZERO_BYTE_GAS - ZERO_BYTE_GAS
    return f"({ZERO_BYTE_GAS} * bigint(length({data})) + {surcharge} * {nonzero_bytes})"
