"""Business reports built on the star schema.

In these reports, a "transaction" or "basket" is a single sales line item; only ``baskets`` analyzes
whole shopping visits. Amounts are in rupees, or in crore (ten million) where the column name indicates
it. Reports exclude returned items unless their docstring states otherwise.
"""
