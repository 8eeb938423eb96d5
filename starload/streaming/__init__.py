"""The order-fact load as a restartable stream."""
