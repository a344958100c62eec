"""Z-order (Morton) sort keys, which approximately preserve spatial locality."""

from collections.abc import Sequence


def z_order(coordinates: Sequence[str], n_bits: int) -> list[str]:
    """Build sort keys by interleaving the leading `n_bits` of three to six coordinates in [0, 1)."""
    n_axes = len(coordinates)
    bit_width = 16 if n_axes == 3 else 8

    def spread_bits(bits: str) -> str:
        """Repeatedly split and shift bit groups until adjacent bits are `n_axes` positions apart."""
        for size in (size for size in (8, 4, 2, 1) if size < bit_width):
            mask = sum(
                2**size - 1 << offset * n_axes for offset in range(0, bit_width, size)
            )
            bits = f"({bits} * {1 + 2 ** (size * (n_axes - 1))}L & {mask}L)"
        return bits

    return [
        " + ".join(
            f"{spread_bits(f'(floor(({coordinate}) * {2**depth}d) & {2**bit_width - 1})')} * {2**axis}"
            for axis, coordinate in enumerate(reversed(coordinates))
        )
        for depth in range(bit_width, n_bits + 1, bit_width)
    ]
