"""Model and column descriptions for the data catalog."""

from marginbook.schemas import (
    FULFILLMENT,
    ORDER_VIEW,
    ORDERS,
    REFUNDS,
    REVENUE_MART,
    TAX_MART,
    TAXES,
)

MODEL_DESCRIPTIONS = {
    ORDERS.staged_as: "Every delivered order row that has an id, typed. Repeats are kept.",
    TAXES.staged_as: "Every delivered VAT or duty booking that has an id, typed. Repeats are kept.",
    FULFILLMENT.staged_as: "Every delivered shipment bill that has an id, typed. Repeats are kept.",
    REFUNDS.staged_as: "Every delivered repayment that has an id, typed. Repeats are kept.",
    ORDER_VIEW: "What an order earned and cost, once for each combination of its rows, shipments and refunds.",
    REVENUE_MART: "The order view added up per order date, channel and country. Currencies are not converted.",
    TAX_MART: "Tax to file per month, country, type, channel and currency, without cancelled or unknown orders.",
}

# A column has the same meaning in every model that contains it.
COLUMN_DESCRIPTIONS = {
    "order_id": "The order, exactly as the feed spells it.",
    "order_date": "The day on which the order was placed.",
    "channel": "The shop or marketplace through which the order was sold.",
    "destination_country": "The country that the goods went to.",
    "currency": "The currency of the amounts in the row.",
    "order_status": "completed, refunded or cancelled; any other value earns revenue like a completed order.",
    "gross_sale_amount": "The price of the goods before discount.",
    "discount_amount": "What was taken off the price of the goods.",
    "shipping_fee": "What the buyer paid for shipping.",
    "channel_fee": "What the channel keeps of the sale.",
    "net_sale_amount": "The price of the goods after discount.",
    "has_negative_amount_flag": "1 if the price before discount is below zero, else 0.",
    "loaded_at": "When the row was read from its feed.",
    "tax_transaction_id": "The id of the tax booking.",
    "transaction_date": "The day for which the tax was booked; it decides the filing month.",
    "tax_type": "VAT or DUTY.",
    "taxable_amount": "The amount that the rate was applied to.",
    "tax_rate": "The rate as a fraction.",
    "tax_amount": "The tax as booked.",
    "fulfillment_id": "The id of the shipment.",
    "fulfillment_date": "The day on which the shipment left.",
    "warehouse_cost": "What picking and packing cost.",
    "shipping_cost": "What the carrier was paid.",
    "customs_clearance_cost": "What clearing customs cost; nothing at home.",
    "total_fulfillment_cost": "Fulfillment as billed, whether or not its items add up to that.",
    "refund_id": "The id of the repayment.",
    "refund_date": "The day on which the buyer was repaid.",
    "refund_amount": "What the buyer was repaid.",
    "refund_reason": "Why the buyer was repaid; may be free text.",
    "shipping_revenue": "What the buyer paid for shipping.",
    "vat_amount": "All VAT booked on the order.",
    "duty_amount": "All duty booked on the order.",
    "total_tax_amount": "All tax booked on the order, of any type.",
    "fulfillment_cost": "The bill for the shipment in this row; 0 without one.",
    "gross_revenue": "Goods after discount plus shipping; 0 if refunded or cancelled.",
    "net_revenue": "What is left after fee, tax and fulfillment. A refunded order loses its refund and its costs.",
    "margin_percentage": "Net in percent of gross revenue, for completed orders whose goods sold for something.",
    "total_orders": "The number of different orders.",
    "completed_orders": "The number of different completed orders.",
    "refunded_orders": "The number of different refunded orders.",
    "total_gross_revenue": "The sum of gross revenue.",
    "total_net_revenue": "The sum of net revenue.",
    "total_channel_fees": "The sum of channel fees, whatever the status.",
    "total_vat": "The sum of VAT, whatever the status.",
    "total_duties": "The sum of duty, whatever the status.",
    "total_refunds": "The sum of refunds, whatever the status.",
    "avg_margin_percentage": "The unweighted mean of the margins that the orders have.",
    "net_margin_percentage": "Total net in percent of total gross revenue.",
    "tax_month": "The first day of the month that the tax is filed for.",
    "tax_transaction_count": "The number of different tax bookings.",
    "unique_order_count": "The number of different orders taxed.",
    "total_taxable_amount": "The sum of the amounts taxed.",
    "avg_tax_rate": "The unweighted mean of the rates.",
    "total_tax_collected": "The sum of the tax booked.",
    "first_transaction_date": "The day of the earliest booking.",
    "last_transaction_date": "The day of the latest booking.",
    "report_generated_at": "When the mart was built.",
}
