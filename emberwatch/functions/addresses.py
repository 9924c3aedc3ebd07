"""SQL expressions for IPv4 addresses and networks."""

from __future__ import annotations

from emberwatch.functions.text import quote

OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"{OCTET_PATTERN}\.{OCTET_PATTERN}\.{OCTET_PATTERN}\.{OCTET_PATTERN}"
PREFIX_LENGTH_PATTERN = "(?:3[0-2]|[12]?[0-9])"


def is_ipv4_address(text: str) -> str:
    """Check whether the text is exactly four octets (0 to 255), without padding or leading zeros."""
    return f"({text} RLIKE " + quote(rf"\A{IPV4_PATTERN}\z") + ")"


def is_ipv4_network(text: str) -> str:
    """Check whether the text is an IPv4 address with an optional CIDR prefix length such as ``/24``."""
    return (
        f"({text} RLIKE "
        + quote(rf"\A{IPV4_PATTERN}(?:/{PREFIX_LENGTH_PATTERN})?\z")
        + ")"
    )


def ipv4_to_int(address: str) -> str:
    """Convert a valid IPv4 address to its unsigned 32-bit value."""
    octets = (
        f"try_cast(split_part({address}, '.', {n}) AS INT) * {256 ** (4 - n)}L"
        for n in (1, 2, 3, 4)
    )
    return f"({' + '.join(octets)})"


def network_prefix(address_int: str, prefix_length: str) -> str:
    """Return the leading ``prefix_length`` bits of an integer address, shared by all addresses in its network."""
    return f"shiftright({address_int}, 32 - {prefix_length})"


def extract_ip_candidates(text: str) -> str:
    """Extract maximal runs of digits and dots long enough to be an address, excluding leading and trailing dots."""
    return f"regexp_extract_all({text}, '[0-9][0-9.]{{5,}}[0-9]', 0)"
