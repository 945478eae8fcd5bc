"""DataFrame transformations that build analytical tables for operations, finance and compliance."""
