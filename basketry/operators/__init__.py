"""DataFrame -> DataFrame operators over orders, lines, the store and the star."""
