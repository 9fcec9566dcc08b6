"""Generic DataFrame operators. They take keys and columns as arguments and do not depend on any lender's schema.

Operators expect missing values to be null. The table readers ensure this by applying
``cleaning.nans_to_null``.
"""
