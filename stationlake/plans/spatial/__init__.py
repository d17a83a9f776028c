"""Jobs for spatial analysis of station locations."""
