"""DataFrame-to-DataFrame transformations.

Unless a function says that it takes raw lines, ``lines`` are invoice lines processed by
:func:`tillbook.operators.cleaning.clean_lines` and so have a ``sales`` column. Monetary values stay
exact decimals throughout, so results do not depend on partitioning or row order.
"""
