"""Training for boosted trees and baseline models, plus persistence, scoring and explanations for the trees."""
