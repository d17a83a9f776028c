"""Jobs for the equipment sales feed."""
