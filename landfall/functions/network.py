"""Convert IPv4 addresses and CIDR ranges to integers so ranges can be matched with equi-joins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName

ADDRESS_BITS = 32

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_PREFIX_LENGTH_PATTERN = r"0*(?:3[0-2]|[12]?\d)"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_ipv4(text: ColumnOrName) -> Column:
    """Check whether `text` is a dotted-decimal IPv4 address without leading zeros or spaces."""
    return F.rlike(text, F.lit(rf"^{_IPV4_PATTERN}\z"))


def is_ipv4_range(text: ColumnOrName) -> Column:
    """Check whether `text` is an IPv4 address with an optional CIDR `/length` suffix."""
    return F.rlike(text, F.lit(rf"^{_IPV4_PATTERN}(?:/{_PREFIX_LENGTH_PATTERN})?\z"))


def ipv4_number(text: ColumnOrName) -> Column:
    """Convert an IPv4 address to its 32-bit integer value, or null if it is invalid."""
    octets = F.split(F.when(is_ipv4(text), F.trim(text)), r"\.").cast("array<bigint>")
    return sum(
        F.shiftleft(octets[index], shift) for index, shift in enumerate(_OCTET_SHIFTS)
    )


def int_to_ipv4(ip_int: ColumnOrName) -> Column:
    """Format a 32-bit integer as a dotted-decimal IPv4 address, preserving nulls."""
    octets = [F.shiftright(ip_int, shift).bitwiseAND(255) for shift in _OCTET_SHIFTS]
    return F.when(F.isnotnull(ip_int), F.concat_ws(".", *octets))


def prefix_length(cidr: ColumnOrName) -> Column:
    """Return the CIDR prefix length, defaulting to 32 for a bare address."""
    return F.coalesce(F.get(F.split(cidr, "/"), 1).try_cast("int"), F.lit(ADDRESS_BITS))


def network_address(ip_int: Column, prefix_len: Column) -> Column:
    """Return the network address of `ip_int` by zeroing its host bits."""
    host_bits = ADDRESS_BITS - prefix_len
    return F.call_function(
        "shiftleft", F.call_function("shiftright", ip_int, host_bits), host_bits
    )
