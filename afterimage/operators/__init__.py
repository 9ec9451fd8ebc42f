"""DataFrame transformations that work on any keyed, versioned table.

Most only build a plan. Key matching, timelines, the as-of join, the bitemporal history and the graph
operators also run jobs when called, and may keep intermediate results in shared scratch space.
"""
