"""Rule catalogs, defined as data so that users can extend or replace them."""
