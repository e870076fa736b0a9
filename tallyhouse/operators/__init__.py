"""DataFrame operators: validation, conforming, rollups and warehouse analytics."""
