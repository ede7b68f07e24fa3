"""Satellite quality bits and per-product masking rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bands each masked product keeps; products not listed here (cover, npp) keep every band.
PRODUCT_BANDS = {
    "mod16": ("ET", "PET"),
    "mod17": ("Gpp",),
    "mod13": ("NDVI", "EVI"),
    "myd13": ("NDVI", "EVI"),
}

# Quality-word bits that must all be zero for a pixel to be kept:
# mod16/mod17: bit 0 (overall quality) and bits 3-4 (cloud state) -> mask 0b11001 = 25;
# mod13/myd13: bits 0-1 (VI quality) -> mask 0b11 = 3.
PRODUCT_QA_MASK = {"mod16": 25, "mod17": 25, "mod13": 3, "myd13": 3}

# Pixel scale, in metres, at which each product is reduced; 30 for any other product.
PRODUCT_SCALE_M = {"mod13": 500, "mod16": 500, "mod17": 500}
DEFAULT_SCALE_M = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def qa_bits(qa, lo: int, hi: int) -> Column:
    """Inclusive bit range [lo, hi] of a quality word: (qa >> lo) & (2^(hi-lo+1) - 1)."""
    return F.shiftright(_col(qa), lo).bitwiseAND((1 << (hi - lo + 1)) - 1)


def is_masked_product(product) -> Column:
    return _col(product).isin(list(PRODUCT_QA_MASK))


def pixel_kept(product, qa) -> Column:
    """True when the pixel passes its product's mask; a NULL quality word never passes."""
    p, q = _col(product), _col(qa)
    expr = None
    for prod, mask in PRODUCT_QA_MASK.items():
        test = F.coalesce(q.bitwiseAND(mask) == 0, F.lit(False))
        expr = F.when(p == prod, test) if expr is None else expr.when(p == prod, test)
    return expr.otherwise(F.lit(True))


def band_selected(product, band) -> Column:
    """True when the band is one its product keeps."""
    p, b = _col(product), _col(band)
    expr = None
    for prod, bands in PRODUCT_BANDS.items():
        test = b.isin(list(bands))
        expr = F.when(p == prod, test) if expr is None else expr.when(p == prod, test)
    return expr.otherwise(F.lit(True))


def mask_rule_text(product) -> Column:
    """Human-readable mask rule of a product, NULL when the product is not masked."""
    p = _col(product)
    expr = None
    for prod, mask in PRODUCT_QA_MASK.items():
        txt = F.lit(f"qa & {mask} = 0")
        expr = F.when(p == prod, txt) if expr is None else expr.when(p == prod, txt)
    return expr


def scale_m(product) -> Column:
    p = _col(product)
    expr = None
    for prod, m in PRODUCT_SCALE_M.items():
        expr = F.when(p == prod, F.lit(m)) if expr is None else expr.when(p == prod, F.lit(m))
    return expr.otherwise(F.lit(DEFAULT_SCALE_M))
