"""Graph analysis of joint ventures between firms."""
