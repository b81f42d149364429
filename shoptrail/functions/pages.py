"""Classification of shop pages by URL path."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

HOME = "/home"
CART = "/cart"
CHECKOUT = "/checkout"
PRODUCT_PREFIX = "/p/"
LISTING_PREFIX = "/c/"

# Site-wide pages with fixed paths, not tied to any product or department.
HUB_PAGES = (
    HOME,
    "/search",
    "/offers",
    "/wishlist",
    CART,
    CHECKOUT,
    "/thanks",
    "/account",
    "/help",
    "/returns",
)
PAGE_KINDS = (*HUB_PAGES, "listing", "product", "other")


def is_product(page: Column) -> Column:
    """Check whether a page is a product detail page."""
    return page.startswith(PRODUCT_PREFIX)


def page_kind(page: Column) -> Column:
    """Classify a page as one of ``PAGE_KINDS``. Returns null for a null page."""
    return (
        when(page.isin(*HUB_PAGES), page)
        .when(page.startswith(LISTING_PREFIX), "listing")
        .when(is_product(page), "product")
        .when(page.isNotNull(), "other")
    )


def department(page: Column) -> Column:
    """``toys`` for ``/c/toys?page=2`` and ``/p/toys/kite``; empty text for pages outside any."""
    in_catalogue = is_product(page) | page.startswith(LISTING_PREFIX)
    segment = substring_index(substring_index(page, "/", 3), "/", -1)
    return when(in_catalogue, substring_index(segment, "?", 1)).otherwise("")
