"""Bit-parallel Levenshtein distance (Myers 1999)."""

from collections.abc import Hashable, Sequence


def edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], block_size: int = 4096
) -> int:
    """Return the minimum number of insertions, deletions and substitutions that turn ``left`` into ``right``.

    The DP matrix is processed in blocks of ``block_size`` rows, so memory is linear in the sequence length.
    Each block column is encoded as two bitmasks: rows with a vertical delta of +1 (``v_pos``) and of -1 (``v_neg``).
    """
    h_deltas = [1] * len(right)
    for start in range(0, len(left), block_size):
        block = left[start : start + block_size]
        match_masks = {}
        for row, item in enumerate(block):
            match_masks[item] = match_masks.get(item, 0) | 1 << row
        block_mask = (1 << len(block)) - 1
        last_row = len(block) - 1
        v_pos, v_neg = block_mask, 0
        for column, (item, h_delta) in enumerate(zip(right, h_deltas, strict=True)):
            matches = match_masks.get(item, 0) | (h_delta < 0)
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
            h_pos = v_neg | block_mask & ~(diag_zero | v_pos)
            h_neg = v_pos & diag_zero
            h_deltas[column] = (h_pos >> last_row) - (h_neg >> last_row)
            h_pos = h_pos << 1 | (h_delta > 0)
            h_neg = h_neg << 1 | (h_delta < 0)
            v_pos = block_mask & (h_neg | ~(diag_zero | h_pos))
            v_neg = block_mask & h_pos & diag_zero
    return len(left) + sum(h_deltas)
