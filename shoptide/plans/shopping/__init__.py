"""Shopping analytics: funnels, cart abandonment, co-purchases and personalization models."""

from shoptide.plans.shopping.carts import cart_abandonment_job, cart_abandonment_stream
from shoptide.plans.shopping.propensity import purchase_propensity
from shoptide.plans.shopping.recommendations import item_recommendations
from shoptide.plans.shopping.reports import items_bought_together, purchase_funnel

__all__ = [
    "cart_abandonment_job",
    "cart_abandonment_stream",
    "item_recommendations",
    "items_bought_together",
    "purchase_funnel",
    "purchase_propensity",
]
