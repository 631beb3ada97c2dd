"""Statistical models of prices, demand and guest opinion.

Only a bounded number of parameters is held in memory. Effects per neighbourhood, listing or guest
scale with the market, so they stay in DataFrames.
"""
