"""Workforce analytics: staff composition, employment terms and attrition.

Strings are matched exactly, so ``Unhappy`` and ``unhappy`` are different termination reasons.
"""
